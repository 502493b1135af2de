if(value < lower_fence, lower_fence, if(value > upper_fence, upper_fence, value))
